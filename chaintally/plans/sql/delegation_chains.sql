WITH RECURSIVE pointers AS (
    SELECT * FROM latest_delegates WHERE delegate NOT IN (account, '0x' || repeat('0', 40))),
walks AS (
    SELECT contract, account, account AS reached, []::VARCHAR[] AS passed FROM latest_delegates
    UNION ALL
    SELECT w.contract, w.account, p.delegate, list_append(passed, reached)
    FROM walks w JOIN pointers p ON p.contract = w.contract AND p.account = w.reached
    WHERE NOT list_contains(passed, reached))
SELECT contract, account, IF(circular, NULL, reached) AS final_delegate,
       IF(circular, NULL, len(passed)) AS hops, circular
FROM (SELECT *, list_contains(passed, reached) AS circular FROM walks)
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY contract, account)
