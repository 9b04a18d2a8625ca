"""Change plans: reviewable tables of insert / update / delete / keep /
error rows, and the code that applies them to new table paths."""
