SELECT
    model_id,
    direction,
    (row_number() OVER (
        PARTITION BY model_id, direction
        ORDER BY if(direction = 'attack', -coefficient, coefficient), feature_index, feature
    ))::INTEGER AS place,
    feature,
    coefficient,
    abs(coefficient) AS abs_coefficient
FROM (SELECT *, unnest(['attack', 'benign']) AS direction FROM model_features)
QUALIFY place <= 25
