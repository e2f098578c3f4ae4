-- uses: accepted_records
WITH places (place, column_name) AS (
    VALUES (7, 'price'), (8, 'original_price'), (9, 'discount_rate'), (10, 'quantity_sold'), (11, 'rating_average'),
           (12, 'review_count'), (13, 'is_return_policy'), (14, 'is_freeship_xtra'), (15, 'is_authentic'),
           (16, 'image_count'), (17, 'video_count'), (18, 'is_brand'), (23, 'store_review_count'),
           (24, 'total_follower'), (25, 'is_official'), (26, 'cancel_by_seller_rate'), (28, 'return_rate')
)
SELECT column_name, count(field) AS filled, count(parsed) AS converted, filled - converted AS lost
FROM places
LEFT JOIN (SELECT unnest(range(1, 30)) AS place, unnest(t) AS field, unnest(v) AS parsed
           FROM accepted_records) USING (place)
GROUP BY column_name
