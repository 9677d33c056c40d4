-- The runs that have a bandwidth.
-- uses: run_outcomes
SELECT * FROM run_outcomes WHERE bandwidth IS NOT NULL
