-- A present cell without surrounding Unicode white space; null if nothing is left.
nullif(regexp_replace($present($value), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g'), '')
