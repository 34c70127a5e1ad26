-- Exact reading of money text, as two session functions.
-- docshift_money_general(t): any trimmed text; binds each step once through a
-- one-element array so the expression stays small.
-- The value is 0.<sig> x 10^point; cents and sub give it exactly as
-- cents / 10^2 + sub / 10^30 when it has at most 36 integer digits and 30 decimals.
CREATE OR REPLACE TEMPORARY FUNCTION docshift_money_general(t STRING)
RETURNS STRUCT<valid: BOOLEAN, canon: STRING, on_scale: BOOLEAN, cents: DECIMAL(38,0), sub: DECIMAL(38,0)>
RETURN element_at(transform(array(named_struct(
    'ok', coalesce(t RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z', false),
    'negative', regexp_extract(t, '^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z', 1) = '-',
    'exp_text', regexp_extract(t, '^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z', 4),
    'int_digits', regexp_extract(t, '^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z', 2),
    'frac_digits', regexp_extract(t, '^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z', 3)
  )), p -> element_at(transform(array(named_struct(
    'ok', p.ok,
    'negative', p.negative,
    'exponent', CASE WHEN p.exp_text = '' THEN CAST(0 AS DECIMAL(36,0)) ELSE try_cast(p.exp_text AS DECIMAL(36,0)) END,
    'exp_text', p.exp_text,
    'n_int', length(p.int_digits),
    'digits', concat(p.int_digits, p.frac_digits),
    'no_lead', regexp_replace(concat(p.int_digits, p.frac_digits), '^0+', '')
  )), q -> element_at(transform(array(named_struct(
    'valid', q.ok,
    'negative', q.negative,
    'sig', regexp_replace(q.no_lead, '0+$', ''),
    'exact', coalesce(CAST(q.n_int - (length(q.digits) - length(q.no_lead)) + q.exponent AS STRING),
                      concat(CAST(q.n_int - (length(q.digits) - length(q.no_lead)) AS STRING), 'e', q.exp_text)),
    -- far beyond the length of any text, a nearer point gives the same answers below
    'point', CAST(greatest(-1000000000, least(1000000000,
               q.n_int - (length(q.digits) - length(q.no_lead))
               + coalesce(q.exponent, CASE WHEN q.exp_text LIKE '-%' THEN -1000000000 ELSE 1000000000 END))) AS INT)
  )), n -> element_at(transform(array(named_struct(
    'valid', n.valid,
    'negative', n.negative,
    'zero', n.sig = '',
    'canon', CASE WHEN n.sig = '' THEN '0'
                  ELSE concat(CASE WHEN n.negative THEN '-' ELSE '' END, n.sig, 'e', n.exact) END,
    'on_scale', n.sig = '' OR length(n.sig) - n.point <= 2,
    'fits', n.sig = '' OR (n.point <= 36 AND length(n.sig) - n.point <= 30),
    'whole', CASE WHEN n.point <= 0 THEN '0'
                  WHEN n.point >= length(n.sig)
                    THEN concat(n.sig, repeat('0', greatest(least(n.point - length(n.sig), 40), 0)))
                  ELSE substring(n.sig, 1, n.point) END,
    'fraction', CASE WHEN n.point <= 0 THEN concat(repeat('0', greatest(least(-n.point, 40), 0)), n.sig)
                     WHEN n.point >= length(n.sig) THEN ''
                     ELSE substring(n.sig, n.point + 1, 64) END
  )), x -> element_at(transform(array(named_struct(
    'usable', x.valid AND x.fits,
    'cents', CASE WHEN x.zero THEN CAST(0 AS DECIMAL(38,0))
                  ELSE try_cast(concat(x.whole, substring(rpad(x.fraction, 2, '0'), 1, 2)) AS DECIMAL(38,0)) END,
    'sub', CASE WHEN x.zero OR length(substring(x.fraction, 3, 64)) = 0 THEN CAST(0 AS DECIMAL(38,0))
                ELSE try_cast(rpad(substring(x.fraction, 3, 64), 28, '0') AS DECIMAL(38,0)) END
  )), v -> element_at(transform(array(named_struct(
    'cents', CASE WHEN v.usable THEN CASE WHEN x.negative THEN -v.cents ELSE v.cents END END,
    'sub', CASE WHEN v.usable THEN CASE WHEN x.negative THEN -v.sub ELSE v.sub END END
  )), w -> named_struct(
    'valid', x.valid,
    'canon', CASE WHEN x.valid THEN
               CASE WHEN v.usable THEN concat(CAST(w.cents AS STRING), ':', CAST(w.sub AS STRING))
                    ELSE concat('x', x.canon) END END,
    'on_scale', x.valid AND x.on_scale,
    'cents', w.cents,
    'sub', w.sub
  )), 1)), 1)), 1)), 1)), 1)), 1)
;
-- docshift_parse_money(t): trims whitespace; plain two-decimal text takes a direct path.
CREATE OR REPLACE TEMPORARY FUNCTION docshift_parse_money(t STRING)
RETURNS STRUCT<valid: BOOLEAN, canon: STRING, on_scale: BOOLEAN, cents: DECIMAL(38,0), sub: DECIMAL(38,0)>
RETURN CASE
  WHEN trim(BOTH concat(' ', char(9), char(10), char(13), char(12), char(11)) FROM t)
       RLIKE '^-?[0-9]{1,36}[.][0-9]{2}\\z'
  THEN named_struct(
    'valid', true,
    'canon', concat(CAST(try_cast(regexp_replace(trim(BOTH concat(' ', char(9), char(10), char(13), char(12), char(11)) FROM t),
                                             '[.]', '') AS DECIMAL(38,0)) AS STRING), ':0'),
    'on_scale', true,
    'cents', try_cast(regexp_replace(trim(BOTH concat(' ', char(9), char(10), char(13), char(12), char(11)) FROM t),
                                 '[.]', '') AS DECIMAL(38,0)),
    'sub', CAST(0 AS DECIMAL(38,0)))
  ELSE docshift_money_general(trim(BOTH concat(' ', char(9), char(10), char(13), char(12), char(11)) FROM t))
END
