"""Read-only audits that find data the load missed, would reject or would overwrite."""
