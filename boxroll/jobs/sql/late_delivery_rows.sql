WITH
r AS (SELECT DISTINCT ON (reference) * FROM reading),
h AS (SELECT id, max(datetime) AS hi FROM reading WHERE id IS NOT NULL AND datetime IS NOT NULL GROUP BY id),
k AS (SELECT id, make_timestamp(((epoch_us(hi) - 295000000) - (((epoch_us(hi) - 295000000) % 300000000) + 300000000) % 300000000) + 295000000) AS cutoff FROM h),
nx AS (SELECT DISTINCT ON (reference) * FROM reading_next WHERE reference NOT IN (SELECT reference FROM reading))
SELECT nx.reference, nx.id, nx.datetime, nx.temperature, k.cutoff FROM nx JOIN k ON nx.id = k.id WHERE nx.datetime IS NOT NULL AND nx.datetime <= k.cutoff
