"""Survey jobs: each function reads the survey tables from a folder and returns
its result table.  They compose the operators of ``censuskit.operators``."""
