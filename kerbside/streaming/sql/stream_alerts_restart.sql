-- The windows that end above their threshold; a stop makes no difference.
SELECT * EXCLUDE (threshold) FROM $rule_windows WHERE metric > threshold
