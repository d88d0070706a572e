SELECT * FROM stage_allocations
