SELECT * FROM db_channels
