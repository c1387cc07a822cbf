"""DuckDB SQL reference implementations of corpus queries."""

TOP_PHRASES_SQL = r"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents)),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    counts AS MATERIALIZED (
        SELECT lang, phrase, size, count(*) AS f
        FROM (
            SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
                lambda start: array_to_string(words[start:start + size - 1], ' '))) AS phrase
            FROM pieces, range(1, 5) sizes(size))
        GROUP BY ALL HAVING f >= 30),
    candidates AS (
        SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words
        FROM counts WHERE size > 1),
    cuts AS (
        SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head,
            array_to_string(words[k + 1:], ' ') AS tail
        FROM candidates, range(1, 4) places(k) WHERE k < size),
    weakest AS (
        SELECT c.lang, c.phrase, a, heads.f AS l, tails.f AS r,
            (2000000::HUGEINT * a // (heads.f + tails.f))::BIGINT AS score
        FROM cuts c
        JOIN counts heads ON heads.lang = c.lang AND heads.phrase = c.head
        JOIN counts tails ON tails.lang = c.lang AND tails.phrase = c.tail
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
    held AS (
        SELECT lang, array_to_string(words[start:stop], ' ') AS phrase, max(a) AS longer
        FROM candidates, range(1, 4) starts(start), range(2, 5) stops(stop)
        WHERE start < stop AND stop <= size AND stop - start + 1 < size GROUP BY 1, 2)
    SELECT lang,
        row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest JOIN totals USING (lang) LEFT JOIN held USING (lang, phrase)
    WHERE 100::HUGEINT * coalesce(longer, 0) < 80::HUGEINT * a
    QUALIFY rank <= 2000"""
