"""Small input batches with hand-computed expected results. All rows are synthetic, with deliberate data errors."""

DIRTY_BATCH = [
    "1,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,2,100,2024-01-06",
    "2,102,Lamp,Lumo,Home,2,South,Offline,Paris,3,100USD,2024/02/29",
    "3,101,Kettle,Acme,Kitchen,1,North,Online,,1,50,2024-03-01",
    "4, ,Lamp,Lumo,Home,2,South,Offline,Paris,1,30,2024-03-02",
    "5,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,-2,100,2024-03-03",
    "5,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,4,200,2024-03-03",
    "1,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,9,900,2024-03-04",
    "6,102,Lamp,Lumo,Home,2,South,Offline,Paris,two,60,2024-03-05",
    "7,102,Lamp,Lumo,Home,2,South,Offline,Paris,1,free,2024-03-06",
    "8,102,Lamp,Lumo,Home,2,South,Offline,Paris,1,30,2024-02-30",
    "9,102,Lamp,Lumo,Home,2,South,Offline,Paris,2,19.99,2024-03-07",
    "10,101,Kettle,Acme,Kitchen,1,North,Offline, ,1,50,2024-03-08",
    "11,101,Kettle,Acme,Kitchen,1,North,Online,Berlin,1,50,2023-12-31",
    "12,102,Lamp,Lumo,Home,2,South,Offline,Paris,8,USD 1,2024/3/9",
    "13,102,Lamp,Lumo,Home,2,South,Offline,Paris,1,,2024-03-10",
    "14,101,Kettle,Acme,Kitchen,1,North, ,Berlin,1,50,2024-03-11",
    "15,101,Kettle Pro,Acme,Kitchen,1,North,Online,Berlin,1,80,2024-03-12",
    "16,102,Lamp,Lumo,Home,2,South,Offline,Paris,0,0,",
]

# Passes validation as is, although cleaning would change both rows.
VALID_BATCH = [
    "21,101,Kettle,Acme,Kitchen,1,North,Online,,2,100USD,2024/01/05",
    "22,102,Lamp,Lumo,Home,2,South,Offline,Paris,1,30,2024/1/5",
]

# Follows DIRTY_BATCH: sale 1 with new values and renamed dimension members, and a sale whose members are all new.
SECOND_BATCH = [
    "1,101,Kettle Max,Acme,Kitchen,1,North Hub,Online,Berlin,7,700,2024-04-01",
    "31,103,Desk,Oak,Office,3,East,Partner,Athens,2,400,2024-04-02",
]
