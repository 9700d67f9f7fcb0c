WITH codes AS (
  SELECT vec_id, (len(embedding) + 7) // 8 AS width,
    list_filter(generate_series(1, len(embedding)),
      lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS ones
  FROM embeddings WHERE len(embedding) > 0
), distances AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
    (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INTEGER AS distance
  FROM codes q JOIN codes c USING (width) WHERE q.vec_id % 20 = 0
)
SELECT query_id,
  row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
  neighbour_id, distance
FROM distances QUALIFY rank <= 10
