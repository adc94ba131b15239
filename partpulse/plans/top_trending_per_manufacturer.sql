-- The five largest daily trending excesses per manufacturer as of 1998-06-17.
SELECT mfr_name, part_number, rank::INTEGER AS rank, delta_more_than_one_stddev, clicks_this_week, confidence_met
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY mfr_name ORDER BY delta_more_than_one_stddev DESC, part_number) AS rank
    FROM {{trending_daily}} AS t
) WHERE rank <= 5
