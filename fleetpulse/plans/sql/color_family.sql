-- Catalogue colors with their normalised name and family.
SELECT color_id, color_name, lower(trim(color_name, ' ')) AS normalized_color,
       coalesce(lower(trim(color_name, ' ')) IN ('gray', 'grey', 'silver'), false) AS is_silver,
       CASE WHEN lower(trim(color_name, ' ')) = 'black' THEN 'black'
            WHEN lower(trim(color_name, ' ')) = 'white' THEN 'white'
            WHEN lower(trim(color_name, ' ')) IN ('gray', 'grey', 'silver') THEN 'silver'
            ELSE 'other' END AS color_family
FROM car_colors
