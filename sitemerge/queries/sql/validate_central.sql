-- The validation findings against central as given.
SELECT * EXCLUDE (central_as) FROM findings WHERE central_as = 'given'
