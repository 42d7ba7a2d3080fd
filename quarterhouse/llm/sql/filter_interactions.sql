-- Every document through every order of the five standard filters, one step at a time.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part,
           concat(
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content)
                    THEN 'C' END,
               CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY content) THEN 'E' END
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order,
           CAST(unnest(range(1, 6)) AS INTEGER) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, substr(filter_order, step, 1) AS letter,
           contains(failed, substr(filter_order, step, 1)) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM failures, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (NOT arrives AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
           count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost
    FROM outcomes
    GROUP BY ALL
)
SELECT * EXCLUDE (letter),
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley,
       letter AS "filter"
FROM counted
