SELECT ordinal, 'empty_needle' AS issue, CAST(NULL AS INTEGER) AS other_ordinal FROM signature_rules WHERE needle = ''
UNION ALL SELECT ordinal, 'needle_not_lower', NULL FROM signature_rules WHERE needle <> lower(needle)
UNION ALL SELECT ordinal, 'bad_field', NULL FROM signature_rules
  WHERE vector = 'header' AND (field IS NULL OR field <> lower(trim(field)))
UNION ALL SELECT ordinal, 'field_on_other', NULL FROM signature_rules WHERE vector <> 'header' AND field IS NOT NULL
UNION ALL SELECT ordinal, 'unknown_vector', NULL FROM signature_rules
  WHERE vector NOT IN ('header', 'link', 'div_id', 'script', 'generator')
UNION ALL SELECT ordinal, 'bad_weight', NULL FROM signature_rules WHERE weight IS NOT NULL AND weight NOT BETWEEN 1 AND 100
UNION ALL
SELECT a.ordinal, CASE WHEN a.technology = b.technology THEN 'duplicate' ELSE 'conflict' END, b.ordinal
FROM signature_rules a JOIN signature_rules b
  ON a.vector = b.vector AND a.field IS NOT DISTINCT FROM b.field AND a.needle = b.needle AND b.ordinal < a.ordinal
UNION ALL
SELECT a.ordinal, 'overlap', b.ordinal
FROM signature_rules a JOIN signature_rules b
  ON a.vector = b.vector AND a.field IS NOT DISTINCT FROM b.field
WHERE b.needle <> '' AND a.needle <> b.needle AND contains(a.needle, b.needle) AND a.technology <> b.technology
