-- input: unmatched_descriptions
SELECT NOT coalesce(bool_or(critical), false) AS passed FROM unmatched
