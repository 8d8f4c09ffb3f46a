-- Least-squares prediction error per state on the keyed test rows, with state labels.
WITH clean AS (
  SELECT * FROM persons
  WHERE agep IS NOT NULL AND schl IS NOT NULL AND sex IS NOT NULL AND rac1p IS NOT NULL
    AND pincp IS NOT NULL AND NOT isnan(pincp) AND pincp > 0
), vals AS (
  SELECT 'sex' AS col, CAST(CAST(sex AS DOUBLE) AS VARCHAR) AS label FROM clean
  UNION ALL SELECT 'rac1p', CAST(CAST(rac1p AS DOUBLE) AS VARCHAR) FROM clean
  UNION ALL SELECT 'schl', CAST(CAST(schl AS DOUBLE) AS VARCHAR) FROM clean
), dict AS (
  SELECT col, label, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS idx
  FROM vals GROUP BY col, label
), prepared AS (
  SELECT c.serialno, c.sporder, c.batch_id, c.st,
         CAST(c.agep AS DOUBLE) AS agep, CAST(c.schl AS DOUBLE) AS schl, CAST(c.sex AS DOUBLE) AS sex,
         CAST(c.rac1p AS DOUBLE) AS rac1p, c.pincp,
         ds.idx AS sex_idx, dr.idx AS rac1p_idx, dh.idx AS schl_idx
  FROM clean c
  JOIN dict ds ON ds.col = 'sex' AND ds.label = CAST(CAST(c.sex AS DOUBLE) AS VARCHAR)
  JOIN dict dr ON dr.col = 'rac1p' AND dr.label = CAST(CAST(c.rac1p AS DOUBLE) AS VARCHAR)
  JOIN dict dh ON dh.col = 'schl' AND dh.label = CAST(CAST(c.schl AS DOUBLE) AS VARCHAR)
), train AS (
  SELECT * FROM prepared WHERE CAST(('0x' || substr(md5('42:' || CAST(serialno AS VARCHAR) || ':' || CAST(sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8000
), s0 AS (
  SELECT covar_pop(agep, agep) AS a00,
         covar_pop(agep, sex_idx) AS a01,
         covar_pop(agep, rac1p_idx) AS a02,
         covar_pop(agep, schl_idx) AS a03,
         covar_pop(agep, pincp) AS c0,
         covar_pop(sex_idx, agep) AS a10,
         covar_pop(sex_idx, sex_idx) AS a11,
         covar_pop(sex_idx, rac1p_idx) AS a12,
         covar_pop(sex_idx, schl_idx) AS a13,
         covar_pop(sex_idx, pincp) AS c1,
         covar_pop(rac1p_idx, agep) AS a20,
         covar_pop(rac1p_idx, sex_idx) AS a21,
         covar_pop(rac1p_idx, rac1p_idx) AS a22,
         covar_pop(rac1p_idx, schl_idx) AS a23,
         covar_pop(rac1p_idx, pincp) AS c2,
         covar_pop(schl_idx, agep) AS a30,
         covar_pop(schl_idx, sex_idx) AS a31,
         covar_pop(schl_idx, rac1p_idx) AS a32,
         covar_pop(schl_idx, schl_idx) AS a33,
         covar_pop(schl_idx, pincp) AS c3,
         avg(agep) AS m0,
         avg(sex_idx) AS m1,
         avg(rac1p_idx) AS m2,
         avg(schl_idx) AS m3,
         avg(pincp) AS my
  FROM train
), s1 AS (
  SELECT a00,
         a01,
         a02,
         a03,
         c0,
         a10 - a10 / a00 * a00 AS a10,
         a11 - a10 / a00 * a01 AS a11,
         a12 - a10 / a00 * a02 AS a12,
         a13 - a10 / a00 * a03 AS a13,
         c1 - a10 / a00 * c0 AS c1,
         a20 - a20 / a00 * a00 AS a20,
         a21 - a20 / a00 * a01 AS a21,
         a22 - a20 / a00 * a02 AS a22,
         a23 - a20 / a00 * a03 AS a23,
         c2 - a20 / a00 * c0 AS c2,
         a30 - a30 / a00 * a00 AS a30,
         a31 - a30 / a00 * a01 AS a31,
         a32 - a30 / a00 * a02 AS a32,
         a33 - a30 / a00 * a03 AS a33,
         c3 - a30 / a00 * c0 AS c3,
         m0,
         m1,
         m2,
         m3,
         my
  FROM s0
), s2 AS (
  SELECT a00,
         a01,
         a02,
         a03,
         c0,
         a10,
         a11,
         a12,
         a13,
         c1,
         a20,
         a21 - a21 / a11 * a11 AS a21,
         a22 - a21 / a11 * a12 AS a22,
         a23 - a21 / a11 * a13 AS a23,
         c2 - a21 / a11 * c1 AS c2,
         a30,
         a31 - a31 / a11 * a11 AS a31,
         a32 - a31 / a11 * a12 AS a32,
         a33 - a31 / a11 * a13 AS a33,
         c3 - a31 / a11 * c1 AS c3,
         m0,
         m1,
         m2,
         m3,
         my
  FROM s1
), s3 AS (
  SELECT a00,
         a01,
         a02,
         a03,
         c0,
         a10,
         a11,
         a12,
         a13,
         c1,
         a20,
         a21,
         a22,
         a23,
         c2,
         a30,
         a31,
         a32 - a32 / a22 * a22 AS a32,
         a33 - a32 / a22 * a23 AS a33,
         c3 - a32 / a22 * c2 AS c3,
         m0,
         m1,
         m2,
         m3,
         my
  FROM s2
), b_3 AS (
  SELECT *, (c3) / a33 AS b3 FROM s3
), b_2 AS (
  SELECT *, (c2 - a23 * b3) / a22 AS b2 FROM b_3
), b_1 AS (
  SELECT *, (c1 - a12 * b2 - a13 * b3) / a11 AS b1 FROM b_2
), b_0 AS (
  SELECT *, (c0 - a01 * b1 - a02 * b2 - a03 * b3) / a00 AS b0 FROM b_1
), coef AS (
  SELECT *, my - (b0 * m0 + b1 * m1 + b2 * m2 + b3 * m3) AS b_int FROM b_0
), scored AS (
  SELECT p.st, p.pincp,
         c.b_int + c.b0 * p.agep + c.b1 * p.sex_idx + c.b2 * p.rac1p_idx + c.b3 * p.schl_idx AS prediction
  FROM prepared p, coef c WHERE CAST(('0x' || substr(md5('42:' || CAST(p.serialno AS VARCHAR) || ':' || CAST(p.sporder AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 >= 8000
), labels AS (
  SELECT code, min(label) AS label FROM code_labels WHERE variable = 'ST' GROUP BY code
)
SELECT s.st, l.label AS state_label, count(*) AS n,
       sqrt(avg((s.prediction - s.pincp) * (s.prediction - s.pincp))) AS rmse,
       avg(s.prediction - s.pincp) AS mean_error
FROM scored s LEFT JOIN labels l ON l.code = s.st GROUP BY s.st, l.label
