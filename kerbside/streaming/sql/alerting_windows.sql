-- The final alerts, without the wording of their messages.
SELECT * EXCLUDE (rides) FROM $rule_windows WHERE metric > threshold
