CASE WHEN json_type(element, '$.$1') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN
    regexp_replace(element ->> '$.$1', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
END
