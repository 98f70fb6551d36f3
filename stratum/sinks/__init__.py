"""Writers for stored tables: whole tables, single partitions and upserts."""
