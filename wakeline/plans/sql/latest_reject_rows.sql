-- The ten most recently logged rejects.
SELECT * FROM position_rejects ORDER BY elt_rejected_at DESC, raw_time DESC NULLS LAST, ship_name NULLS LAST, lat NULLS LAST,
  lon NULLS LAST, sog NULLS LAST, cog NULLS LAST, dq_reason NULLS LAST LIMIT 10
