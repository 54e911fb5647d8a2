"""Storage layer: lake tables, landed CSV chunks, the catalog and scratch space."""
