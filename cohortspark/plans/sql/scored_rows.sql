-- Score rows with a probability.
SELECT * FROM head_scores WHERE prob IS NOT NULL
