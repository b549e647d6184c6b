-- The listed WMO codes, with their label and its place in the order of conditions.
SELECT unnest(codes) AS weather_code, label, place
FROM (VALUES (1, 'Ciel Dégagé', [0]), (2, 'Partiellement Nuageux', [1, 2, 3]), (3, 'Brouillard', [45, 48]),
             (4, 'Bruine', [51, 53, 55]), (5, 'Pluie', [61, 63, 65]), (6, 'Neige', [71, 73, 75]),
             (7, 'Averses', [80, 81, 82]), (8, 'Orage', [95, 96, 99])) AS labels(place, label, codes)
