"""End-to-end jobs: delivered text files in, text reports out."""
