-- uses: places
SELECT place_key, coalesce(arg_min(r.category, rule_rank), label) AS category,
       min(rule_rank) AS rule_rank
FROM places LEFT JOIN category_rules r ON keyword <> '' AND contains(label, lower(keyword))
GROUP BY place_key, label
