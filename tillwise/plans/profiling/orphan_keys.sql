SELECT relation, missing_key, count(*) AS child_rows FROM orphans GROUP BY ALL
