"""Writers: partitioned files, text folders, databases, topics and batched delivery."""
