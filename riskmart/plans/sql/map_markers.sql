-- One marker per located wide-table row, with an escaped HTML popup and a colour.
WITH {wide}
SELECT Language_ID, Latitude, Longitude,
  '<strong>Language:</strong> ' || {esc:Language_Name} || '<br><strong>Family:</strong> ' || {esc:Family_Name}
  || '<br><strong>Genus:</strong> ' || {esc:Genus_Name} || '<br><strong>Status:</strong> ' || {esc:Status}
  || '<br><strong>Macroarea:</strong> ' || {esc:Macroarea} AS Popup,
  CASE WHEN coalesce(contains(Status, 'endangered'), false) THEN 'red' ELSE 'blue' END AS Color
FROM wide WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
