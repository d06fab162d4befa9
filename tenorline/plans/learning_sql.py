"""DuckDB reference query for ``evaluate_lexicon``, the only job in ``learning`` with an exact result."""

from tenorline.plans.shared_sql import scored

LEXICON_CONFUSION = f"""
WITH judged AS (
    SELECT label, sign(score)::INT AS predicted FROM ({scored("FROM rated_sentences WHERE label IN (-1, 0, 1)")})),
cells AS (FROM (SELECT unnest([-1, 0, 1]) AS label), (SELECT unnest([-1, 0, 1]) AS predicted))
SELECT cells.label, cells.predicted, count(judged.label) AS ratings,
       ratings / nullif(sum(ratings) OVER (PARTITION BY cells.label), 0) AS share
FROM cells LEFT JOIN judged ON judged.label = cells.label AND judged.predicted = cells.predicted
GROUP BY cells.label, cells.predicted"""
