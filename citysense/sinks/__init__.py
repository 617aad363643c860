"""Writers: time-chunked observation tables, rejects, JDBC and topics."""
