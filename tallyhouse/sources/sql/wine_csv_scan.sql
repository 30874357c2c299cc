WITH numbers AS (
    SELECT *,
        [if(regexp_full_match(f, '-?\d{1,30}([.]\d+)?([eE][-+]?\d\d?)?'), f, NULL)::DOUBLE
            FOR f IN fields[:11]] AS reals,
        if(regexp_full_match(fields[12], '-?\d{1,9}'), fields[12], NULL)::INT AS quality
    FROM (${inbox_records}) WHERE feed = 'wine')
SELECT line_no,
    CASE WHEN fields IS NULL THEN 'malformed'
         WHEN list_count(fields) > list_count(list_append(reals, quality)) THEN 'bad_value'
         ELSE 'ok' END AS status,
    reals[1] AS fixed_acidity, reals[2] AS volatile_acidity, reals[3] AS citric_acid,
    reals[4] AS residual_sugar, reals[5] AS chlorides, reals[6] AS free_sulfur_dioxide,
    reals[7] AS total_sulfur_dioxide, reals[8] AS density, reals[9] AS ph, reals[10] AS sulphates,
    reals[11] AS alcohol, quality
FROM numbers
