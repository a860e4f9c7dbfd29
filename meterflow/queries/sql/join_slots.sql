SELECT slot.meter_id, slot.ts, winner.ts AS reading_ts, [[@]]
FROM {{slot_grid}} slot
LEFT JOIN {{first_per_bucket}} winner ON winner.meter_id = slot.meter_id AND bucket = slot.ts
