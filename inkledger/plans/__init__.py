"""Jobs that load the service's responses into landing files, the archive, and the user and document tables."""
