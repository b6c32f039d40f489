-- Every stored packet, unchanged, replays and NULL dates kept.
SELECT packet_timestamp AT TIME ZONE 'UTC' AS packet_timestamp, capture_timestamp AT TIME ZONE 'UTC' AS capture_timestamp, processing_time AT TIME ZONE 'UTC' AS processing_time, kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, length, src_ip, dst_ip, protocol, ttl, src_port, dst_port, tcp_flags, transport, dns_query, http_host, http_method, is_outbound, packet_size_category, src_ip_class, service, packet_date
FROM raw_packets
