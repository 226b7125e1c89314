-- The downloads of a model in each tier.
FROM (VALUES
    ('Mega', 1000000, 'infinity'::DOUBLE),
    ('Popular', 100000, 999999),
    ('Growing', 10000, 99999),
    ('Emerging', '-infinity'::DOUBLE, 9999)
) AS tiers(popularity_tier, lowest, highest)
