-- The bytes of each sequence of token ids, and how many of its ids the vocabulary has.
SELECT sequence, unhex(string_agg(spelling, '' ORDER BY place)) AS content, count(*) AS known
FROM placed_tokens JOIN spellings USING (token)
GROUP BY sequence
