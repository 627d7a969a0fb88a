SELECT *
FROM (
    SELECT
        master,
        state_code,
        if(master = 'town', taluk_code, NULL) AS taluk_code,
        code,
        description,
        changed_at
    FROM masters
    WHERE master IN ('city', 'taluk', 'town')
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY master, state_code, taluk_code, code
    ORDER BY changed_at DESC NULLS FIRST, description DESC NULLS LAST
)
