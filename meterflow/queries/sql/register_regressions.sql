SELECT *, if(new_value * 2 < prev_value, 'restart', 'dip') AS kind
FROM {{register_steps}}
WHERE new_value < prev_value
