"""Reference SQL for the text jobs, for DuckDB over ``prose_lines``.

DuckDB's ``\\s`` is ASCII-only, so the separator class lists Unicode white
space and U+001C to U+001F explicitly.
"""

_SEP = (r"[\s\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
        r"\x{202F}\x{205F}\x{3000}]+")


def _tokens(expr: str) -> str:
    return f"""
  SELECT line_id, (i)::INT AS pos, token
  FROM (SELECT line_id, list_filter(regexp_split_to_array(coalesce({expr}, ''), '{_SEP}'),
                                    lambda x: x <> '') AS toks FROM prose_lines),
       LATERAL (SELECT unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS i)"""


RAW_TOKENS_SQL = _tokens("value")
DOT_SPLIT_TOKENS_SQL = _tokens("replace(value, '.', ' ')")
LONG_TOKENS_SQL = f"SELECT * FROM ({DOT_SPLIT_TOKENS_SQL}) WHERE length(token) > 10"
DIGIT_TOKENS_SQL = f"SELECT * FROM ({DOT_SPLIT_TOKENS_SQL}) WHERE regexp_matches(token, '[012]')"
TOKENS_WITHOUT_KA_SQL = f"SELECT * FROM ({DOT_SPLIT_TOKENS_SQL}) WHERE NOT contains(token, 'ка')"
TOKENS_STARTING_A_SQL = f"SELECT * FROM ({RAW_TOKENS_SQL}) WHERE starts_with(token, 'а')"
TOKENS_WITHOUT_SIGNS_SQL = (f"SELECT * FROM ({RAW_TOKENS_SQL}) "
                            "WHERE NOT contains(token, 'ъ') AND NOT contains(token, 'ь')")
TOKEN_FILTER_COUNTS_SQL = f"""
SELECT 'raw_tokens' AS query, count(*) AS tokens FROM ({RAW_TOKENS_SQL})
UNION ALL SELECT 'dot_split_tokens', count(*) FROM ({DOT_SPLIT_TOKENS_SQL})
UNION ALL SELECT 'long_tokens', count(*) FROM ({LONG_TOKENS_SQL})
UNION ALL SELECT 'digit_tokens', count(*) FROM ({DIGIT_TOKENS_SQL})
UNION ALL SELECT 'tokens_without_ka', count(*) FROM ({TOKENS_WITHOUT_KA_SQL})
UNION ALL SELECT 'tokens_starting_a', count(*) FROM ({TOKENS_STARTING_A_SQL})
UNION ALL SELECT 'tokens_without_signs', count(*) FROM ({TOKENS_WITHOUT_SIGNS_SQL})"""
TEXT_ROUND_TRIP_SQL = "SELECT coalesce(value, '') AS value FROM prose_lines"

_WORDS = r"[\p{L}\p{M}\p{Nd}]+"

PHRASE_SEARCH_SQL = f"""
WITH lines AS (SELECT line_id, list_transform(regexp_extract_all(value, '{_WORDS}'), lambda w: lower(w)) AS words FROM prose_lines
               WHERE value IS NOT NULL),
  places AS (SELECT line_id, words, unnest(generate_series(1, len(words))) AS pos FROM lines),
  wanted AS (SELECT * FROM (VALUES ('река', ['река']), ('на берег', ['на', 'берег']), ('в город', ['в', 'город']), ('e-mail', ['e', 'mail'])) v(phrase, parts))
SELECT phrase, line_id, pos::INT AS pos FROM places, wanted
WHERE words[pos] = parts[1] AND words[pos:pos + len(parts) - 1] = parts"""
