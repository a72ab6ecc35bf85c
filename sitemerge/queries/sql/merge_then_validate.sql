-- The validation findings against central after the merge.
SELECT * EXCLUDE (central_as) FROM findings WHERE central_as = 'merged'
