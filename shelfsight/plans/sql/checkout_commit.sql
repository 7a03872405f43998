SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS action_at FROM checkout_preview
