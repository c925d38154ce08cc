"""Readers of the raw zone: landed report files, listings, replay pages and logs."""
