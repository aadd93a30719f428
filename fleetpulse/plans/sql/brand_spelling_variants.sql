-- Brands spelled several ways.
SELECT lower(trim(car_brand, ' ')) AS normalized_brand,
       list(DISTINCT car_brand ORDER BY car_brand) AS spellings, count(*) AS models
FROM car_models WHERE car_brand IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT car_brand) >= 2
