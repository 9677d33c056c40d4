-- uses: relative_settings
WITH always_set AS (
  SELECT *, avg(relative) OVER (PARTITION BY setting, value) AS alone
  FROM relative_settings WHERE NOT regexp_matches(setting, 'mqdeadline|bfq'))
SELECT a.setting AS setting_a, a.value AS value_a, b.setting AS setting_b, b.value AS value_b, count(*) AS runs,
       avg(a.relative) AS mean_relative, avg(a.relative) / nullif(min(a.alone) * min(b.alone), 0) AS lift
FROM always_set a JOIN always_set b ON a.id = b.id AND a.setting < b.setting
GROUP BY a.setting, a.value, b.setting, b.value
HAVING count(*) >= 5
