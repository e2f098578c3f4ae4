-- uses: origin_pieces
SELECT spelling, count(*) AS mentions FROM origin_pieces WHERE country IS NULL GROUP BY spelling
