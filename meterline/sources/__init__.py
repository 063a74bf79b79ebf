"""Readers and writers: trip files, landing listings, file formats, JDBC and catalog tables."""
