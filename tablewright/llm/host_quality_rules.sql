WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, place, n_words,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
           AS run
    FROM numbered
), flagged AS (
    SELECT doc_id, place, place + 7 <= n_words AND count(*) OVER (PARTITION BY doc_id, run) > 1 AS twice FROM windows
), covered AS (
    SELECT doc_id, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated FROM flagged
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 30 * len(lines) AS any_failed
    FROM split LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM covered WHERE repeated GROUP BY doc_id) USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS docs, count(*) FILTER (any_failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failures / docs) AS mean, var_samp(failures / docs) AS variance, avg(1 / docs) AS noise,
           CASE WHEN variance > 0 AND noise < 1 THEN (variance / (mean * (1 - mean)) - noise) / (1 - noise) END AS rho,
           CASE WHEN rho > 0 THEN least(greatest(1 / rho - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts
), rates AS (
    SELECT source, (failures + mean * strength) / (docs + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, host_rate
FROM measured LEFT JOIN rates USING (source)
