-- Languages whose genus belongs to another family than the language.
SELECT l.Language_ID, l.Family_ID, l.Genus_ID, g.Family_ID AS Genus_Family_ID
FROM wh_languages l JOIN wh_genera g ON l.Genus_ID = g.Genus_ID
WHERE l.Family_ID IS NOT NULL AND g.Family_ID IS NOT NULL AND g.Family_ID <> l.Family_ID
