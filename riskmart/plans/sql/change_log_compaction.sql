-- The highest-seq change per language.
SELECT * FROM language_changes QUALIFY row_number() OVER (PARTITION BY Language_ID ORDER BY seq DESC) = 1
