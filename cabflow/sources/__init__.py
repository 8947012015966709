"""Readers and writers: raw trip files, the fetch log, the landed layer and the catalog."""
