-- Each volume question's period and total, by testing every accepted prescription against it.
WITH wordings AS (
    SELECT kind, concept, ' ' || array_to_string(
        [lower(t) FOR t IN regexp_extract_all(phrase, '[\p{L}\p{Nd}]+')], ' ') || ' ' AS wording
    FROM (
        SELECT kind, phrase, concept FROM glossary WHERE kind IN ('product', 'tier', 'region')
        UNION SELECT * FROM label_aliases WHERE kind = 'country' AND length(spelling) > 2
        UNION SELECT 'specialty', specialty, specialty FROM hcp_master
    )
), asked AS (
    SELECT question_id, hcp_id, asked_at::DATE AS day, instr(line, ' excluding ') AS cut,
        if(cut = 0, line, line[:cut]) AS wanted, if(cut = 0, '', line[cut + 10:]) AS unwanted,
        string_split(regexp_extract(line,
            ' (last (month|quarter|year)|last [1-9][0-9]{0,2} days|in 20[0-9]{2}|since spring) ', 1
        ), ' ') AS period
    FROM rep_questions JOIN question_lines USING (question_id)
    WHERE question_id IN (
        SELECT question_id FROM question_matches WHERE kind = 'measure' AND concept = 'volume')
), dated AS (
    SELECT *, least(day, CASE
        WHEN period[2] IN ('month', 'quarter', 'year') THEN date_trunc(period[2], day)::DATE - 1
        WHEN period[1] = 'in' THEN make_date(period[2]::INT, 12, 31) END) AS date_to,
        CASE WHEN period[2] IN ('month', 'quarter', 'year') THEN date_trunc(period[2], date_to)::DATE
            WHEN period[3] = 'days' THEN day - period[2]::INT + 1
            WHEN period[1] = 'in' THEN make_date(period[2]::INT, 1, 1)
            WHEN period[1] = 'since' THEN make_date(year(day) - (month(day) < 3)::INT, 3, 1)
        END AS date_from
    FROM asked
), scoped AS (
    SELECT question_id, hcp_id, date_from, date_to,
        coalesce(list(kind || '=' || concept) FILTER (contains(wanted, wording)), []) AS included,
        coalesce(list(kind || '=' || concept) FILTER (contains(unwanted, wording)), []) AS excluded,
        count(DISTINCT kind) FILTER (contains(wanted, wording)) AS n_kinds,
        coalesce(bool_or(kind <> 'product'), false) AS names_group
    FROM dated LEFT JOIN wordings ON contains(wanted, wording) OR contains(unwanted, wording)
    GROUP BY ALL
), facts AS (
    SELECT hcp_id, prescription_date, quantity, ['product=' || product, 'tier=' || tier,
        'region=' || region, 'country=' || country, 'specialty=' || specialty] AS traits
    FROM accepted JOIN prescribers USING (hcp_id)
), totals AS (
    SELECT question_id, sum(quantity) FILTER (
        len(list_intersect(traits, included)) = n_kinds AND NOT list_has_any(traits, excluded)
    ) AS volume
    FROM scoped s, facts f
    WHERE (s.hcp_id IS NULL OR names_group OR s.hcp_id = f.hcp_id)
        AND prescription_date BETWEEN coalesce(date_from, prescription_date) AND date_to
    GROUP BY question_id
)
SELECT question_id, date_from, date_to, coalesce(volume, 0)::BIGINT AS volume
FROM scoped LEFT JOIN totals USING (question_id)
