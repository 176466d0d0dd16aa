CASE WHEN $1 > 0 THEN '#2ECC71' WHEN $1 < 0 THEN '#E15554' ELSE '#F2A93B' END
