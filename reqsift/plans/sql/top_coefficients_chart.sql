-- uses: export_top_coefficients
SELECT
    model_id,
    (row_number() OVER (
        PARTITION BY model_id ORDER BY coefficient, direction = 'attack', place
    ))::INTEGER AS bar_no,
    feature,
    coefficient,
    if(direction = 'attack', 'Attack', 'Benign') AS direction_label
FROM export_top_coefficients
WHERE place <= 15
