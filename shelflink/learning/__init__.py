"""Models trained on linked catalog records to help enrich the unlinked ones."""
