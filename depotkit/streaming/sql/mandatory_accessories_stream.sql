SELECT * FROM ${mandatory_accessories} WHERE accessory_no > 0
