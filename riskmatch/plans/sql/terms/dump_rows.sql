-- Each exported line, with typed values where its fields are numbers of the right kind.
SELECT line_no,
       coalesce(len(fields) = 12 AND fields[1] != '' AND fields[12] != '' AND list_bool_and(
           list_transform(fields, lambda field, n: field = '' OR CASE
               WHEN n IN (5, 6, 7, 8, 11) THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
               WHEN NOT regexp_full_match(field, '-?[0-9]+(\.0+)?') THEN false
               WHEN n IN (1, 12) THEN try_cast(field AS BIGINT) IS NOT NULL
               ELSE try_cast(field AS INTEGER) IS NOT NULL END)), false) AS well_formed,
       try_cast(fields[1] AS BIGINT) AS id,
       try_cast(fields[2] AS INTEGER) AS age,
       try_cast(fields[3] AS INTEGER) AS gender,
       try_cast(fields[4] AS INTEGER) AS family_members,
       try_cast(fields[5] AS DOUBLE) AS financial_education,
       try_cast(fields[6] AS DOUBLE) AS risk_propensity,
       try_cast(fields[7] AS DOUBLE) AS income,
       try_cast(fields[8] AS DOUBLE) AS wealth,
       try_cast(fields[9] AS INTEGER) AS income_investment,
       try_cast(fields[10] AS INTEGER) AS accumulation_investment,
       try_cast(fields[11] AS DOUBLE) AS financial_status,
       try_cast(fields[12] AS BIGINT) AS client_id
FROM (SELECT line_no,
             list_transform(string_split(line, ','), lambda field: trim(field, e' \t\r')) AS fields
      FROM needs_dump)
