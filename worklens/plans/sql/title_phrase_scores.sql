WITH o AS ({{run_objects}}),
ti AS (SELECT row_number() OVER () AS tid,
              trim(regexp_replace(regexp_replace(lower(display_name), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) AS norm
       FROM o WHERE display_name IS NOT NULL),
tk AS (SELECT tid, list_filter(string_split(norm, ' '), lambda w: length(w) >= 2 AND NOT list_contains({{stop_words}}, w)) AS toks FROM ti),
ph AS (SELECT tid, unnest(list_concat(
         list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]),
         list_transform(range(1, len(toks) - 1), lambda i: toks[i] || ' ' || toks[i + 1] || ' ' || toks[i + 2]))) AS phrase
       FROM tk),
tf AS (SELECT tid, phrase, count(*) AS tf FROM ph GROUP BY tid, phrase),
nt AS (SELECT count(*)::DOUBLE AS n FROM ti),
df AS (SELECT phrase, count(*) AS df FROM tf GROUP BY phrase),
kept AS (SELECT df.* FROM df, nt WHERE df.df >= 2 AND df.df <= 0.5 * nt.n),
w AS (SELECT tf.tid, tf.phrase, kept.df, tf.tf * (ln((1 + nt.n) / (1 + kept.df)) + 1) AS w
      FROM tf JOIN kept ON kept.phrase = tf.phrase, nt),
u AS (SELECT phrase, df, w / sqrt(sum(w * w) OVER (PARTITION BY tid)) AS unit FROM w)
SELECT phrase, any_value(df)::BIGINT AS df, sum(unit) AS score FROM u GROUP BY phrase
