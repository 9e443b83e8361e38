-- The nine provinces and the lower-cased spellings under which they are entered.
SELECT province, unnest(spellings) AS spelling
FROM (VALUES
    ('Central', ['central']),
    ('Eastern', ['eastern']),
    ('North Central', ['n central', 'north central', 'north-central']),
    ('North Western', ['n. western', 'north western', 'north-western', 'northwestern']),
    ('Northern', ['northern']),
    ('Sabaragamuwa', ['sabaragamuva', 'sabaragamuwa']),
    ('Southern', ['southern']),
    ('Uva', ['uva', 'uwa']),
    ('Western', ['western', 'western province', 'western prov.'])
) AS provinces (province, spellings)
