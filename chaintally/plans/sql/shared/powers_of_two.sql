WITH RECURSIVE doubled (bit, power) AS (
    SELECT 0, '1'::BIGNUM UNION ALL SELECT bit + 1, power + power FROM doubled WHERE bit < 256)
SELECT * FROM doubled
