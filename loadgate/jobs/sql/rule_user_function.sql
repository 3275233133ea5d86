SELECT upload_id, row_no, tree_code,
    (list_sum([ascii(tree_code[i]) - ascii('0') FOR i IN range(2, 11)]) % 10)::VARCHAR
        AS expected_digit
FROM clean_trees
WHERE regexp_full_match(tree_code, 'T[0-9]{10}') AND expected_digit <> tree_code[11]
