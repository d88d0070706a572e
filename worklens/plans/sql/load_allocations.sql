SELECT * FROM load_allocations
