"""Column expressions: line splitting, strict dates, browser labels, tag
extraction, role matching and message encoding/decoding."""
