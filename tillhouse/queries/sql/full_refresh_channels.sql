SELECT row_number() OVER (ORDER BY code) AS channel_key, code AS channel_code,
    if(code = 'ecommerce', 'E-commerce', array_to_string(list_transform(
        string_split(replace(code, '_', ' '), ''),
        lambda c, i: if(i > 1 AND code[i - 1] SIMILAR TO '[\p{Lu}\p{Ll}\p{Lt}]', lower(c), upper(c))
    ), '')) AS channel_name
FROM (SELECT DISTINCT $present(channel) AS code FROM orders_file)
WHERE code IS NOT NULL
